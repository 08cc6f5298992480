-- Staged rows with month-over-month growth of monthly listeners.
WITH decoded AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(
                tokens,
                '(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u(?:[0-9a-cA-Ce-fE-F][0-9a-fA-F]{3}|[dD][0-7][0-9a-fA-F]{2})|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})*'
            )
            THEN json_extract_string(('"' || tokens || '"')::JSON, '$')
        END AS decoded_tokens
    FROM playlist_summary
),
pieces AS (
    SELECT
        *,
        list_filter(
            list_transform(
                string_split(regexp_replace(decoded_tokens, '[\[\]]', '', 'g'), ','),
                lambda t: regexp_replace(t, '^[\t\n\x0b\f\r\x85\pZ]+|[\t\n\x0b\f\r\x85\pZ]+$', '', 'g')
            ),
            lambda t: t <> ''
        ) AS toks
    FROM decoded
)
SELECT
    playlist_uri, owner, streams, stream30s, dau, wau, mau, mau_previous_month,
    mau_both_months, users, skippers, owner_country, n_tracks, n_local_tracks, n_artists,
    n_albums, monthly_stream30s, monthly_owner_stream30s,
    coalesce(list_filter(toks, lambda x, i: list_position(toks, x) = i), []::VARCHAR[])
        AS playlist_tokens,
    list_filter(
        [{'genre': genre_1, 'genre_rank': 1::BIGINT},
         {'genre': genre_2, 'genre_rank': 2::BIGINT},
         {'genre': genre_3, 'genre_rank': 3::BIGINT}],
        lambda s: s.genre IS NOT NULL AND s.genre <> '-'
    ) AS playlist_genre,
    list_filter(
        [{'mood': mood_1, 'mood_rank': 1::BIGINT},
         {'mood': mood_2, 'mood_rank': 2::BIGINT},
         {'mood': mood_3, 'mood_rank': 3::BIGINT}],
        lambda s: s.mood IS NOT NULL AND s.mood <> '-'
    ) AS playlist_mood,
    (mau - mau_previous_month)::DOUBLE / nullif(mau_previous_month, 0) AS mau_growth_ratio
FROM pieces
