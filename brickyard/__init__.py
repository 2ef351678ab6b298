"""brickyard: a layered (bronze, silver, gold) sales warehouse built on Spark DataFrames.

Raw CRM and ERP extracts are loaded into typed bronze tables, cleansed into silver
tables, and published as a star schema of two dimensions and one fact. Reusable
column functions, DataFrame operators, data-quality checks, analytics queries and
streaming feed loaders are composed from Spark built-ins, so Catalyst can push
filters, prune columns and choose join strategies.
"""

__version__ = "0.1.0"
