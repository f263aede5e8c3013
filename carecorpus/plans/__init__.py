"""End-to-end batch jobs. Each takes DataFrames and an output path, and aborts if a stage fails."""
