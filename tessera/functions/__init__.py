"""Column expressions used by the jobs: flags, audit columns, decoding, masking, casts."""
