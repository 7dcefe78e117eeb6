"""Command-line interface with one subcommand per job, run against a warehouse root and a topic."""
