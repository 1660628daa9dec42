SELECT
    store_id, product_id, closing_stock AS current_stock, units_sold::DOUBLE AS forecast_demand,
    average AS average_weekly_demand, risk_status,
    CASE risk_status
        WHEN 'STOCKOUT_RISK' THEN if(closing_stock = 0,
            'Current stock is zero',
            'Forecast demand meets or exceeds current stock')
        WHEN 'LOW_STOCK' THEN concat_ws('; ',
            if(closing_stock - units_sold < safety_stock,
                'Projected stock after next-week demand falls below safety stock', NULL),
            if(closing_stock <= reorder_point, 'Current stock is at or below reorder point', NULL))
        WHEN 'OVERSTOCK' THEN if(average = 0,
            'Positive stock remains despite zero demand in the last four observed weeks',
            'Inventory covers at least 8 weeks of recent average demand')
        ELSE 'Stock exceeds next-week forecast and reorder point; projected stock meets safety stock; '
            || 'supply is below the overstock threshold'
    END AS risk_reason
FROM $current_risk
