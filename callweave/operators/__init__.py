"""Storage-agnostic DataFrame transformations. Each processes all tenants at once."""
