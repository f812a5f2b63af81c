-- uses: archive_rows
SELECT * EXCLUDE (received_at) FROM filing_rows
UNION ALL
SELECT file_seq - min(file_seq) OVER () + 1 + (SELECT coalesce(max(file_seq), 0) FROM filing_rows),
       * EXCLUDE (file_seq, received_at)
FROM archive_rows
