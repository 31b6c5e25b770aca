-- Prefix '_' before every non-overlapping occurrence of 'the', and the number of insertions.
SELECT doc_id,
       CASE WHEN text IS NULL OR length(text) = 0 THEN text ELSE replace(text, 'the', '_the') END AS tagged,
       CASE WHEN text IS NULL OR length(text) = 0 THEN 0
            ELSE ((length(text) - length(replace(text, 'the', ''))) // 3)::INT END AS matches
FROM documents
