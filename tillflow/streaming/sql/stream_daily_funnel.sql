SELECT * FROM $conversion_funnel
