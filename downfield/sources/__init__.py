"""Feed schemas, readers and writers, and the landing of the raw feeds."""
