{{hourly_funnel}}
