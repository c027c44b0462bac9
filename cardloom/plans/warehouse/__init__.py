"""Jobs that cleanse raw records and load them into the warehouse."""
