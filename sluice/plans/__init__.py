"""End-to-end replication jobs built from the operators."""
