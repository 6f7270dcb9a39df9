"""Writers for feature tables, model documents and result documents."""
