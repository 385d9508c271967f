"""Call graph algorithms. Every iteration is materialized to shared storage for fault tolerance."""
