"""Customer master data: extract cleaning and the SCD Type 2 and Type 6 dimensions."""
