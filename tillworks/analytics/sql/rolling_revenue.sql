-- uses: checked_rows
-- uses: silver_tables
-- uses: sales_marts
SELECT this.order_date, this.channel, this.revenue,
    sum(past.revenue) FILTER (this.order_date - past.order_date < 7)::DECIMAL(28, 2) AS revenue_7d,
    sum(past.revenue) FILTER (this.order_date - past.order_date < 28)::DECIMAL(28, 2) AS revenue_28d,
    sum(past.revenue) FILTER (year(past.order_date) = year(this.order_date))::DECIMAL(28, 2) AS revenue_ytd
FROM daily_sales AS this
JOIN daily_sales AS past ON past.channel = this.channel AND past.order_date <= this.order_date
GROUP BY this.order_date, this.channel, this.revenue
