"""Jobs that update the stored register or report on its changes."""
