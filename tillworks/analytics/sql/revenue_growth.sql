-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month, channel, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM daily_sales
    GROUP BY ALL
)
SELECT this.*,
    coalesce(last_month.revenue, 0)::DECIMAL(28, 2) AS previous_month_revenue,
    coalesce(last_year.revenue, 0)::DECIMAL(28, 2) AS previous_year_revenue,
    (this.revenue - last_month.revenue)::DOUBLE / nullif(last_month.revenue, 0) AS month_growth,
    (this.revenue - last_year.revenue)::DOUBLE / nullif(last_year.revenue, 0) AS year_growth,
    this.revenue::DOUBLE / nullif(sum(this.revenue) OVER (PARTITION BY this.month), 0) AS channel_share
FROM monthly AS this
LEFT JOIN monthly AS last_month ON last_month.channel = this.channel AND last_month.month = this.month - INTERVAL 1 MONTH
LEFT JOIN monthly AS last_year ON last_year.channel = this.channel AND last_year.month = this.month - INTERVAL 1 YEAR
