"""ETL jobs that stage the sources, then build and publish the orders, customers and products tables."""
