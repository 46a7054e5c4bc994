"""Column functions: line parsing, naming, age bands, bin widths, dates, SQL text checks and AES protection."""
