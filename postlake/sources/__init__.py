"""Reading the archive files and the named tables of a data folder."""
