"""Query entry points over a folder of tables, and the batch jobs built from them."""
