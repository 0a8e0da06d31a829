"""Entity resolution jobs that find related or potentially duplicate companies and people."""
