"""Table-level building blocks: dedup, keyed loads, surrogate keys, SCD2, fuzzy matching, audits."""
