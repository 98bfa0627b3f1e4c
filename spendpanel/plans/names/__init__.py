"""Name matching and entity resolution for municipalities and suppliers."""
