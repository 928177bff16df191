"""Jobs composed from operators: cleaning, star schema, reports and analyses."""
