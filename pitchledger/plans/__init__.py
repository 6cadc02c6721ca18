"""The warehouse: bronze and silver tables, gold views, and the jobs that build them."""
