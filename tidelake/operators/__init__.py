"""DataFrame -> DataFrame steps of the lake transforms; each works on batch and streaming DataFrames."""
