"""End-to-end batch jobs that read their inputs and write to an output directory."""
