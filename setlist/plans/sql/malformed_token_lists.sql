-- Source rows whose title text, wrapped in double quotes, is not a valid JSON string.
SELECT playlist_uri, tokens, meta_integration_identifier, meta_change_timestamp
FROM playlist_summary
WHERE tokens IS NOT NULL
  AND NOT regexp_full_match(
    tokens,
    '(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u(?:[0-9a-cA-Ce-fE-F][0-9a-fA-F]{3}|[dD][0-7][0-9a-fA-F]{2})|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})*'
  )
