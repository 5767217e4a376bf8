"""Ready-to-run jobs over a data root: reports, modeling, publishing, writers."""
