"""Text exports: one line per row, written as part files into a new folder."""
