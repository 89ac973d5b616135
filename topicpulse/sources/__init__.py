"""Readers and writers: declared table schemas, landed reports, fact stores,
panel snapshots, CMS imports and the chart export."""
