"""User analytics: accounts and roles, admin workload, and guest activity over time."""
