"""DataFrame-to-DataFrame operators grouped by domain; none of them reads files."""
