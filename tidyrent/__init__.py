"""tidyrent: clean spreadsheet exports of a film-rental chain into typed tables,
load them safely, and answer business questions over them, on Spark."""
