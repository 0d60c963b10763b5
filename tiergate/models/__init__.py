"""Tables built from raw loads: cleaned tables, intermediate models and marts."""
