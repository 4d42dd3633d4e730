"""The jobs as DataFrame functions: reports, loads, commands and audits."""
