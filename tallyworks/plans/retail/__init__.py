"""Weekly department sales: merging, auditing, reporting and inventory planning."""
