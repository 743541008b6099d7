"""Layer jobs and the named analyses built from the operators."""
