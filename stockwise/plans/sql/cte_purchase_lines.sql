-- Purchase schedule lines with decimal quantities, effective quantity and delivery day.
lines AS (
    SELECT PurchasingDocument, PurchasingDocumentItem, ScheduleLine,
        CAST(ScheduleLineOrderQuantity AS DECIMAL(18,3)) AS ordered,
        CAST(ScheduleLineCommittedQuantity AS DECIMAL(18,3)) AS committed,
        CASE WHEN CAST(ScheduleLineCommittedQuantity AS DECIMAL(18,3)) IS NULL
               OR CAST(ScheduleLineCommittedQuantity AS DECIMAL(18,3)) = 0
             THEN CAST(ScheduleLineOrderQuantity AS DECIMAL(18,3))
             ELSE CAST(ScheduleLineCommittedQuantity AS DECIMAL(18,3)) END AS effective,
        CAST(epoch_ms(TRY_CAST(regexp_extract(ScheduleLineDeliveryDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS DATE) AS day
    FROM purchase_schedule_lines
)
