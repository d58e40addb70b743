"""Jobs composed from the operators, one per published table or report."""
