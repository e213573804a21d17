"""Reports and analyses built from the operators."""
