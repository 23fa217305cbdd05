"""Table-building plans: classification tables, crosswalks, registry and trade jobs."""
