"""Data quality audits of the register, including issues that lenient processing would hide."""
