"""File layout and storage usage: compaction, clustering, retention and related reports."""
