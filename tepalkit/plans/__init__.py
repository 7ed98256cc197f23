"""End-to-end batch jobs that read from input paths and write results under an output path."""
