WITH people AS (
  SELECT c.id, k.full_name AS coach, c.credit_score_baseline_meeting_date_c AS since, c.credit_baseline_amount_c AS start,
         c.credit_active_meeting_amount_c - c.credit_baseline_amount_c AS change
  FROM crm_customers c JOIN coaches k ON k.active AND k.coach_id = c.primary_coach_c
  WHERE c.fake_customer_c = false AND c.credit_score_baseline_meeting_date_c < DATE '2019-06-22'
    AND isfinite(c.credit_baseline_amount_c) AND isfinite(c.credit_active_meeting_amount_c)
    AND c.name IS DISTINCT FROM 'Walk-In Attendee, Group Sessions'
),
counted AS (
  SELECT p.coach, p.start, p.change, CAST(count(m.id) AS DOUBLE) AS meetings
  FROM people p LEFT JOIN crm_meetings m ON m.customer_c = p.id AND m.status_c = 'Attended'
    AND m.date_time_c >= p.since AND m.date_time_c < TIMESTAMP '2019-06-22'
  GROUP BY p.id, p.coach, p.start, p.change
),
-- What the starting score explains is taken out of both the meetings and the change.
lines AS (
  SELECT coach, count(*) AS n, regr_slope(meetings, start) AS by_start, regr_intercept(meetings, start) AS at_zero,
         regr_slope(change, start) AS change_by_start, regr_intercept(change, start) AS change_at_zero
  FROM counted GROUP BY coach
),
rests AS (
  SELECT c.coach, l.n, c.change, c.meetings - l.at_zero - l.by_start * c.start AS further,
         c.change - l.change_at_zero - l.change_by_start * c.start AS gained
  FROM counted c JOIN lines l USING (coach)
),
sums AS (
  SELECT coach, n, avg(change) AS mean_change, sum(further * further) AS ff, sum(further * gained) AS fg, sum(gained * gained) AS gg
  FROM rests GROUP BY coach, n
)
SELECT coach, n AS customers, mean_change, CASE WHEN n >= 4 AND ff > 1e-9 THEN fg / ff END AS points_per_meeting,
       CASE WHEN n >= 4 AND ff > 1e-9 THEN sqrt((gg - fg * fg / ff) / (n - 3) / ff) END AS standard_error
FROM sums
