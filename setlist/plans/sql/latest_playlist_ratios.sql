-- Premium share and growth ratios of each playlist's current row (chosen as in the
-- current-row snapshot).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY playlist_uri ORDER BY meta_change_timestamp DESC NULLS LAST, owner DESC NULLS LAST, streams DESC NULLS LAST, stream30s DESC NULLS LAST, dau DESC NULLS LAST, wau DESC NULLS LAST, mau DESC NULLS LAST, mau_previous_month DESC NULLS LAST, mau_both_months DESC NULLS LAST, users DESC NULLS LAST, skippers DESC NULLS LAST, owner_country DESC NULLS LAST, n_tracks DESC NULLS LAST, n_local_tracks DESC NULLS LAST, n_artists DESC NULLS LAST, n_albums DESC NULLS LAST, monthly_stream30s DESC NULLS LAST, monthly_owner_stream30s DESC NULLS LAST, tokens DESC NULLS LAST, genre_1 DESC NULLS LAST, genre_2 DESC NULLS LAST, genre_3 DESC NULLS LAST, mood_1 DESC NULLS LAST, mood_2 DESC NULLS LAST, mood_3 DESC NULLS LAST, meta_integration_identifier DESC NULLS LAST, premium_mau DESC NULLS LAST, premium_mau_previous_month DESC NULLS LAST) AS pick
    FROM playlist_summary
    WHERE playlist_uri IS NOT NULL
),
latest AS (
    SELECT playlist_uri, owner, streams, stream30s, dau, wau, mau, mau_previous_month, mau_both_months, users, skippers, owner_country, n_tracks, n_local_tracks, n_artists, n_albums, monthly_stream30s, monthly_owner_stream30s, tokens, genre_1, genre_2, genre_3, mood_1, mood_2, mood_3, meta_change_timestamp, meta_integration_identifier, premium_mau, premium_mau_previous_month FROM ranked WHERE pick = 1
)
SELECT playlist_uri, meta_change_timestamp, mau, mau_previous_month, premium_mau,
    premium_mau_previous_month,
    premium_mau::DOUBLE / nullif(mau, 0) AS mau_premium_ratio,
    premium_mau_previous_month::DOUBLE / nullif(mau_previous_month, 0)
        AS mau_previous_month_premium_ratio,
    (mau - mau_previous_month)::DOUBLE / nullif(mau_previous_month, 0) AS mau_growth_ratio,
    (premium_mau - premium_mau_previous_month)::DOUBLE / nullif(premium_mau_previous_month, 0)
        AS premium_mau_growth_ratio
FROM latest
