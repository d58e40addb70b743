"""Feed declarations, schema handling and in-place scans."""
