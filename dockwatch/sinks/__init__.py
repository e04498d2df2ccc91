"""Writers: append-only tables, landing areas and staged CSV."""
