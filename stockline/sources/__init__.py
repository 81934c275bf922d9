"""Reading raw tables, typing them, and the guarded catalog sink."""
