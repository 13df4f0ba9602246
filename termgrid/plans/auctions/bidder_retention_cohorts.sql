-- uses: logged_bids
WITH activity AS (
    SELECT DISTINCT bidder, date_trunc('week', logged_at)::DATE AS week_start FROM logged_bids WHERE bidder != ''
), archived AS (
    SELECT DISTINCT bidder FROM bids WHERE bidder != ''
), members AS (
    SELECT bidder, if(bidder IN (FROM archived), 'archive', min(week_start)::VARCHAR) AS cohort,
           list(week_start) AS weeks
    FROM activity FULL JOIN archived USING (bidder)
    GROUP BY bidder
)
SELECT cohort, week_start, count(*) AS cohort_size,
       count(*) FILTER (list_contains(weeks, week_start)) AS active_bidders,
       count(*) FILTER (list_max(weeks) >= week_start) AS remaining_bidders,
       active_bidders / cohort_size AS retention
FROM members, (SELECT DISTINCT week_start FROM activity)
WHERE cohort = 'archive' OR cohort <= week_start::VARCHAR
GROUP BY cohort, week_start
