SELECT 'SalesOrder' AS column_name, 1 AS position, CAST(count(SalesOrder) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(SalesOrder, '/Date(')) AS DOUBLE) / nullif(count(SalesOrder), 0) AS date_share,
    CAST(max(length(SalesOrder)) AS INTEGER) AS max_length, count(SalesOrder) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'SalesOrderType' AS column_name, 2 AS position, CAST(count(SalesOrderType) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(SalesOrderType, '/Date(')) AS DOUBLE) / nullif(count(SalesOrderType), 0) AS date_share,
    CAST(max(length(SalesOrderType)) AS INTEGER) AS max_length, count(SalesOrderType) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'SalesOrganization' AS column_name, 3 AS position, CAST(count(SalesOrganization) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(SalesOrganization, '/Date(')) AS DOUBLE) / nullif(count(SalesOrganization), 0) AS date_share,
    CAST(max(length(SalesOrganization)) AS INTEGER) AS max_length, count(SalesOrganization) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'DistributionChannel' AS column_name, 4 AS position, CAST(count(DistributionChannel) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(DistributionChannel, '/Date(')) AS DOUBLE) / nullif(count(DistributionChannel), 0) AS date_share,
    CAST(max(length(DistributionChannel)) AS INTEGER) AS max_length, count(DistributionChannel) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'OrganizationDivision' AS column_name, 5 AS position, CAST(count(OrganizationDivision) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(OrganizationDivision, '/Date(')) AS DOUBLE) / nullif(count(OrganizationDivision), 0) AS date_share,
    CAST(max(length(OrganizationDivision)) AS INTEGER) AS max_length, count(OrganizationDivision) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'SoldToParty' AS column_name, 6 AS position, CAST(count(SoldToParty) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(SoldToParty, '/Date(')) AS DOUBLE) / nullif(count(SoldToParty), 0) AS date_share,
    CAST(max(length(SoldToParty)) AS INTEGER) AS max_length, count(SoldToParty) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'CreationDate' AS column_name, 7 AS position, CAST(count(CreationDate) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(CreationDate, '/Date(')) AS DOUBLE) / nullif(count(CreationDate), 0) AS date_share,
    CAST(max(length(CreationDate)) AS INTEGER) AS max_length, count(CreationDate) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'LastChangeDateTime' AS column_name, 8 AS position, CAST(count(LastChangeDateTime) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(LastChangeDateTime, '/Date(')) AS DOUBLE) / nullif(count(LastChangeDateTime), 0) AS date_share,
    CAST(max(length(LastChangeDateTime)) AS INTEGER) AS max_length, count(LastChangeDateTime) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'RequestedDeliveryDate' AS column_name, 9 AS position, CAST(count(RequestedDeliveryDate) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(RequestedDeliveryDate, '/Date(')) AS DOUBLE) / nullif(count(RequestedDeliveryDate), 0) AS date_share,
    CAST(max(length(RequestedDeliveryDate)) AS INTEGER) AS max_length, count(RequestedDeliveryDate) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'OverallSDProcessStatus' AS column_name, 10 AS position, CAST(count(OverallSDProcessStatus) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(OverallSDProcessStatus, '/Date(')) AS DOUBLE) / nullif(count(OverallSDProcessStatus), 0) AS date_share,
    CAST(max(length(OverallSDProcessStatus)) AS INTEGER) AS max_length, count(OverallSDProcessStatus) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'OverallTotalDeliveryStatus' AS column_name, 11 AS position, CAST(count(OverallTotalDeliveryStatus) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(OverallTotalDeliveryStatus, '/Date(')) AS DOUBLE) / nullif(count(OverallTotalDeliveryStatus), 0) AS date_share,
    CAST(max(length(OverallTotalDeliveryStatus)) AS INTEGER) AS max_length, count(OverallTotalDeliveryStatus) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'TotalNetAmount' AS column_name, 12 AS position, CAST(count(TotalNetAmount) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(TotalNetAmount, '/Date(')) AS DOUBLE) / nullif(count(TotalNetAmount), 0) AS date_share,
    CAST(max(length(TotalNetAmount)) AS INTEGER) AS max_length, count(TotalNetAmount) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'TransactionCurrency' AS column_name, 13 AS position, CAST(count(TransactionCurrency) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(TransactionCurrency, '/Date(')) AS DOUBLE) / nullif(count(TransactionCurrency), 0) AS date_share,
    CAST(max(length(TransactionCurrency)) AS INTEGER) AS max_length, count(TransactionCurrency) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT '__metadata.id' AS column_name, 14 AS position, CAST(count("__metadata".id) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with("__metadata".id, '/Date(')) AS DOUBLE) / nullif(count("__metadata".id), 0) AS date_share,
    CAST(max(length("__metadata".id)) AS INTEGER) AS max_length, count("__metadata".id) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT '__metadata.uri' AS column_name, 15 AS position, CAST(count("__metadata".uri) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with("__metadata".uri, '/Date(')) AS DOUBLE) / nullif(count("__metadata".uri), 0) AS date_share,
    CAST(max(length("__metadata".uri)) AS INTEGER) AS max_length, count("__metadata".uri) = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT '__metadata.type' AS column_name, 16 AS position, CAST(count("__metadata"."type") AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with("__metadata"."type", '/Date(')) AS DOUBLE) / nullif(count("__metadata"."type"), 0) AS date_share,
    CAST(max(length("__metadata"."type")) AS INTEGER) AS max_length, count("__metadata"."type") = 0 AS all_null
FROM sales_orders
UNION ALL
SELECT 'to_Item.__deferred.uri' AS column_name, 17 AS position, CAST(count(to_Item.__deferred.uri) AS BIGINT) AS non_null,
    CAST(count(*) FILTER (WHERE starts_with(to_Item.__deferred.uri, '/Date(')) AS DOUBLE) / nullif(count(to_Item.__deferred.uri), 0) AS date_share,
    CAST(max(length(to_Item.__deferred.uri)) AS INTEGER) AS max_length, count(to_Item.__deferred.uri) = 0 AS all_null
FROM sales_orders
