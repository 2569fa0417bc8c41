-- The entries that loading skips.
SELECT file_id, entry_no, feed, reason FROM $feed_entries WHERE reason IS NOT NULL
