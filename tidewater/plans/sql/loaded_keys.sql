-- Distinct stored file paths, project IDs and deployment UIDs.
SELECT DISTINCT 'file' AS key_kind, file_s AS key_value FROM store_meta WHERE file_s IS NOT NULL
UNION
SELECT DISTINCT 'pid', pid FROM store_meta WHERE pid IS NOT NULL
UNION
SELECT DISTINCT 'uid', m_uid FROM store_meta WHERE m_uid IS NOT NULL
