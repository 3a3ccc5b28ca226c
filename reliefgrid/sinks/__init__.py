"""Writers for CSV reports, restartable tables and the lake."""
