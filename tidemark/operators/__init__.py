"""DataFrame-to-DataFrame operators: cleaning, layout, checks, keys, watermarks and audit views."""
