"""Extract the main content of web pages using line-based text density."""
