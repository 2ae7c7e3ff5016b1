"""Country-by-year indicator collections: import, catalog operations and analyses."""
