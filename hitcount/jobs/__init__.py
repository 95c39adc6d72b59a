"""Command-line jobs: ``python -m hitcount.jobs.<name> --input ... --output ...``."""
