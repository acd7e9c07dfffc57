"""The gold layer: dimensions, fact tables, and the reports built on them."""
