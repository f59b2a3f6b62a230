"""End-to-end batch jobs: each reads its input, writes its output and returns its reports."""
