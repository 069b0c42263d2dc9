-- Runbook files by issue id with the first declared error signature.
WITH f AS (SELECT regexp_extract(path, '^runbooks/([^/]+)\.md$', 1) AS issue_id, content
           FROM runbook_files WHERE regexp_matches(path, '^runbooks/([^/]+)\.md$')),
l AS (SELECT issue_id, content,
             list_filter(regexp_split_to_array(content, '\r\n|\r|\n'), lambda x: contains(x, 'Error signature:'))[1] AS line
      FROM f)
SELECT issue_id, content AS runbook, length(content) > 0 AS has_runbook,
       CASE WHEN regexp_matches(line, '^[^`]*`[^`]*`') THEN regexp_extract(line, '^[^`]*`([^`]*)`', 1) END AS signature
FROM l
