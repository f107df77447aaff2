SELECT coalesce(sum(total_applications), 0)::BIGINT AS total_apps,
    coalesce(sum(refused_count), 0)::BIGINT AS total_refused,
    coalesce(round_even(avg(refusal_rate) * 10, 0) / 10, 0) AS avg_refusal_rate,
    format('{:,}', total_apps) AS total_apps_text, format('{:,}', total_refused) AS total_refused_text,
    printf('%g%%', avg_refusal_rate) AS rate_text
FROM ${weekly_stats}
