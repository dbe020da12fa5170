"""DataFrame operators, one module per part of the workload."""
