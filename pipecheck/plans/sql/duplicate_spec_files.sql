-- Issues with both a .yaml and a .yml spec file.
WITH f AS (SELECT regexp_extract(path, '^config/checks/([^/]+)\.(yaml|yml)$', 1) AS issue_id,
                  regexp_extract(path, '^config/checks/([^/]+)\.(yaml|yml)$', 2) AS ext, path, content
           FROM spec_files WHERE regexp_matches(path, '^config/checks/([^/]+)\.(yaml|yml)$'))
SELECT a.issue_id, a.path AS used_path, b.path AS ignored_path, a.content = b.content AS same_content
FROM f a JOIN f b ON a.issue_id = b.issue_id AND a.ext = 'yaml' AND b.ext = 'yml'
