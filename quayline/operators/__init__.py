"""DataFrame -> DataFrame building blocks of the ERP pipeline."""
