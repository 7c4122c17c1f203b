SELECT PurchasingDocument, PurchasingDocumentItem, ScheduleLine,
    CAST(epoch_ms(TRY_CAST(regexp_extract(ScheduleLineDeliveryDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS DATE) AS DeliveryDay,
    ScheduleLineOrderQuantity, ScheduleLineCommittedQuantity
FROM purchase_schedule_lines
WHERE CAST(epoch_ms(TRY_CAST(regexp_extract(ScheduleLineDeliveryDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS DATE) >= @{as_of}
